"""Reports, the star store and the load pipelines built from the operators."""
