"""Domain pipelines: arrests, admissions, covariates, the panel and its profiles."""
