"""Models built on viewing data: similarity, graphs, segmentation and prediction."""
