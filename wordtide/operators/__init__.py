"""DataFrame-to-DataFrame operators: filters, tokenizers, counts, repeats and table maintenance."""
