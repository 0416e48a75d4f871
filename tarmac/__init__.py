"""Flight-delay analytics, training and prediction serving on Apache Spark."""
