"""Multi-step jobs: the incremental load, validation, maintenance and ready-made queries."""
