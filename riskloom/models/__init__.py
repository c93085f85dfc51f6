"""Fitting and applying the two model families: boosted trees and weight-of-evidence scorecards."""
