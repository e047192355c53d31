"""Runtime utilities for scaling jobs: shared storage, salted joins and parallel row numbering."""
