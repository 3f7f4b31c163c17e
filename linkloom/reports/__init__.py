"""Read-only analyses of documents, links, crawls and ranks."""
