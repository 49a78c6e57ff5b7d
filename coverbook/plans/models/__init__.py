"""Models that are trained with Spark ML and scored with plain column expressions."""
