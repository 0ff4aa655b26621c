"""Models fitted on warehouse data for prediction, segmentation and price benchmarking."""
