"""Raw schemas, readers of stored raw tables and landed files, and writers of
landed files, silver tables and warehouse exports."""
