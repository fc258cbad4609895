"""DataFrame -> DataFrame building blocks: current rows, tokens, labels, features,
Naive Bayes, evaluation and corpus statistics."""
