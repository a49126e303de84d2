"""Readers and writers: landed tables, raw feed lines, weather store, feed
documents, dataset files and catalog tables."""
