"""Readers and writers: declared inputs, published tables, CSV, file trees and relational databases."""
