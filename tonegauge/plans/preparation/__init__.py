"""Post cleaning, timestamp parsing, tokenization and training example preparation."""
