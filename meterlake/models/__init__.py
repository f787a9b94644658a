"""Trip segmentation and fare prediction. Only fitted parameters and scores are collected to the driver."""
