"""The companies that operate the networks."""
