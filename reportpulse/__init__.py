"""reportpulse: a relative-sentiment and topic engine for dated analyst reports, on Spark.

Every job is a chain of DataFrame transformations:

* ``sources``   read and write the corpus listing, the document store, the manifest,
                 word lists and model tables;
* ``functions`` column expressions (text cleaning, sentence marking, tokens, dates,
                 ASCII folding, Spanish stemming);
* ``operators`` DataFrame -> DataFrame steps (sentences, sentiment, monthly index,
                 collocations, vocabulary, topic models and their summaries);
* ``plans``     named end-to-end jobs that take a folder of input tables;
* ``streaming`` the incremental forms of ingest, scoring and the monthly index.
"""

from reportpulse.config import TokenProfile, DEFAULT_PROFILE

__all__ = ["TokenProfile", "DEFAULT_PROFILE"]
