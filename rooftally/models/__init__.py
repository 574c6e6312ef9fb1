"""Price and rent models: feature preparation, encoding, training and inference."""
