"""The grade model: feature stages, forest, tuning and scoring (MLlib)."""
