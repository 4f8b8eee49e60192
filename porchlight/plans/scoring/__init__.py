"""Jobs for score-based targeting and model evaluation."""
