"""Writers for model bundles and job outputs."""
