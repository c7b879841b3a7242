"""Machine learning models trained on warehouse tables. Training and scoring both run on Spark."""
