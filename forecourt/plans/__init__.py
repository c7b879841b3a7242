"""Core warehouse jobs: bootstrap, cleaning, the two marts and the daily pipeline."""
