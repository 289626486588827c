"""Jobs that query and maintain the audit trail."""
