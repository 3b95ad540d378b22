"""Models trained on bar history. Feature engineering and scoring use Spark expressions."""
