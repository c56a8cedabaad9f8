"""Price models with distributed training and inference."""
