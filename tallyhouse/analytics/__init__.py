"""Reports, audits and fitted models over staged sales."""
