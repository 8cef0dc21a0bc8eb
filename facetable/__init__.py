"""facetable: Spark jobs for the data work around a face-mask image classifier.

The package turns file listings and profile tables into labelled sample tables,
makes reproducible person-level splits and batches, plans and applies image
augmentations, scores features with linear heads, trains heads, and computes the
metrics, losses and run histories of training logs. Every job is a DataFrame
transformation; Python runs only inside Arrow-batched UDFs for pixel and matrix
work.
"""

__version__ = "0.1.0"
