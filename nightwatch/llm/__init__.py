"""Training-corpus operators: cleaning, de-duplication, mixing, classification, encoding and sharding of documents."""
