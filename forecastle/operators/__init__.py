"""DataFrame-to-DataFrame operators. Chain them with ``DataFrame.transform``."""
