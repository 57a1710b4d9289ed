"""DataFrame operators: run validation, response classification, paging, unwrapping, audits and
landing-zone analytics."""
