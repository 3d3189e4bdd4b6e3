"""The retail models: cleansing, staging, marts and the reports built on them."""
