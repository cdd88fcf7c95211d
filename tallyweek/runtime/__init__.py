"""Runtime support for jobs: file operations, reports, stage markers and shared scratch space."""
