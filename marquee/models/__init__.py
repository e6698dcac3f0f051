"""Sales prediction, segmentation and pattern mining, using MLlib or iterative DataFrame jobs."""
