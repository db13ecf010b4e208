"""Exception types that callers may want to handle separately."""


class ResamplingError(ValueError):
    """The classes cannot be resampled as requested."""


class MinorityClassSizeError(ResamplingError):
    """The minority class is too small to oversample or already meets the target size."""


class NoHardExamplesError(ResamplingError):
    """The classes are so well separated that ADASYN finds no hard examples to oversample."""


class ModelStoreError(RuntimeError):
    """A stored model is missing or cannot be read."""


class WrongModelKind(ModelStoreError):
    """The stored model is not of the type that the job requires."""


class EncoderMismatchError(ModelStoreError):
    """The encoders do not match those used to produce the model's training vectors."""
