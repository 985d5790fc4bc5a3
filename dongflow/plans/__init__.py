"""Domain tables, analyses, audits and whole jobs built from the operators."""
