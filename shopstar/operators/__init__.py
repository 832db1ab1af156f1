"""Reusable DataFrame compositions: checks, global ranks, tree walks, latest versions, history."""
