"""Preparation of text corpora for language-model training: filtering, cleaning, de-duplication,
tokenising, packing and archiving, each as a Spark job."""
