"""Word- and document-level language identification, including for mixed-language text."""
