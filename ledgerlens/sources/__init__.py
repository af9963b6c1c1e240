"""Readers and writers: invoice files, term dictionaries, classifier replies, stored layers."""
