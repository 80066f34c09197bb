"""Models trained on the logs: data-driven attribution, prediction, segmentation and lift."""
