"""Column expressions: JSON access (``json``), calendar (``time``) and measures (``measures``)."""
