"""Multi-step pipelines that read an input directory and keep an output directory up to date."""
