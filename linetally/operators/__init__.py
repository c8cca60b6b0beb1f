"""DataFrame-to-DataFrame operators, composed into jobs by ``linetally.plans``."""
