"""Jobs for the overview and alert panels, with equivalent reference SQL."""
