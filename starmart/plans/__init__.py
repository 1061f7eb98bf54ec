"""Jobs built from the operators: the sales warehouse, its reports, audits and analyses."""
