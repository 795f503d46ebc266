"""Build, stage, publish and update the mart, which has one wide, typed row per station."""
