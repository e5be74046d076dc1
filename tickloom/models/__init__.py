"""Models trained on quote data. Feature extraction, fitting and scoring all run on Spark."""
