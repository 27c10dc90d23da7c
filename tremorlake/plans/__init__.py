"""Batch jobs: each reads its inputs, applies the operators and writes a layer of the lake."""
