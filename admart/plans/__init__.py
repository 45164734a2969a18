"""Models, reports, audits, data tests and jobs built from the operators."""
