"""Feature engineering, fitted on the training months only and applicable to any flights."""
