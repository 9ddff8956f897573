"""Jobs built from the operators: models, reports, checks, extraction and landing."""
