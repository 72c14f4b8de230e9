"""DataFrame-to-DataFrame operators over readings; they compose with ``DataFrame.transform``."""
