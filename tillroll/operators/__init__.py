"""DataFrame-to-DataFrame operators: checks, the star schema, figures and models."""
