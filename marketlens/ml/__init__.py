"""The product-category classifier: training data, model, metrics and the job."""
