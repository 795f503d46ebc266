"""Models that forecast bike availability, impute missing flags and classify stations."""
