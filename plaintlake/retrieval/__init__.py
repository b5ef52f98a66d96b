"""Chunking, embedding and vector search for complaint narratives."""
