"""Inputs: landed feed lines, tenant feed configuration and record parsing."""
