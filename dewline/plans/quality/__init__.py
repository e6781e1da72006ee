"""Jobs that evaluate the deployed models, with equivalent reference SQL."""
