"""Jobs: models, reports, quality, profiling, histories, builds, incremental maintenance, estimates."""
