"""The cleaned tables and the reports built on them."""
