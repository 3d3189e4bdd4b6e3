"""Language-model corpus preparation: operators on documents, pages, vectors and conversations."""
