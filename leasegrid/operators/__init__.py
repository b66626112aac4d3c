"""DataFrame operators: extraction, conforming, loads, audits and history analytics."""
