"""Ready-made jobs: each reads the stored tables under one folder and runs one
operator with its documented parameters."""
