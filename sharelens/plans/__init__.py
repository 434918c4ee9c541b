"""Multi-step jobs: reports, per-market analyses and ready-made jobs over input tables."""
