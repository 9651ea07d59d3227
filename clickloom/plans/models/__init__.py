"""Machine learning models trained on the export."""
