"""Readers and declared schemas: tables, paragraphs, post lines and manifests, labelled CSV, stored models."""
