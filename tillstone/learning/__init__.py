"""Machine learning models trained on the warehouse's orders and products."""
