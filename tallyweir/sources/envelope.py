"""Parses the encryption envelope of a password-protected workbook so that Spark can decrypt it.

The container is a compound file ([MS-CFB]) and the scheme is agile encryption ([MS-OFFCRYPTO] 2.3.4).
Only key derivation happens here: it takes up to millions of hash iterations, too many for a Spark expression.
"""

import base64
import hashlib
import struct
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

CFB_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
AES_BLOCK_SIZE = 16

_SEGMENT_SIZE = 4096
_MINI_SECTOR_SIZE = 64
_MAX_SECTOR_ID = 0xFFFFFFFA
_MAX_SPIN_COUNT = 10_000_000
_AGILE_VERSION = bytes.fromhex("04000400")

# Fixed block keys from the spec, used to derive the decryption key for each XML attribute.
_BLOCK_KEYS = {
    "encryptedVerifierHashInput": bytes.fromhex("fea7d2763b4b9e79"),
    "encryptedVerifierHashValue": bytes.fromhex("d7aa0f6d3061344e"),
    "encryptedKeyValue": bytes.fromhex("146e0be7abacd0d6"),
}


def parse_envelope(content: bytes | memoryview, password: str | None) -> dict:
    """Return the file's ciphertext segments and the password-derived keys. Raise if the file is malformed.

    Without a password, only validate the file and return an empty dict.
    """
    streams = _read_streams(content, {"EncryptionInfo", "EncryptedPackage"})
    if streams.get("EncryptionInfo", b"")[:4] != _AGILE_VERSION:
        raise ValueError("not a workbook with agile encryption")
    encryption_info = ElementTree.fromstring(streams["EncryptionInfo"][8:])
    key_data = encryption_info.find("{*}keyData")
    key_encryptor = encryption_info.find(".//{*}encryptedKey[@spinCount]")
    package = streams["EncryptedPackage"]
    size = int.from_bytes(package[:8], "little")
    ciphertext = _validate_block_alignment(
        package[8 : 8 + size + -size % AES_BLOCK_SIZE], at_least=size
    )
    for element in (key_data, key_encryptor):
        if (element.get("cipherAlgorithm"), element.get("cipherChaining")) != (
            "AES",
            "ChainingModeCBC",
        ):
            raise ValueError("the cipher is not AES-CBC")
    if password is None:
        return {}
    verifier, verifier_hash, secret = _derive_value_keys(key_encryptor, password)
    _validate_block_alignment(secret["data"], at_least=_key_size(key_data))
    salt = base64.b64decode(key_data.get("saltValue"))
    return {
        "verifier": verifier,
        "verifier_hash": verifier_hash,
        "secret": secret,
        "hash_name": key_encryptor.get("hashAlgorithm").replace("-", ""),
        "key_size": _key_size(key_data),
        "size": size,
        "segments": [
            _pad_or_truncate(
                _digest(key_data, salt + struct.pack("<I", offset // _SEGMENT_SIZE)),
                AES_BLOCK_SIZE,
            )
            + ciphertext[offset : offset + _SEGMENT_SIZE]
            for offset in range(0, len(ciphertext), _SEGMENT_SIZE)
        ],
    }


def _derive_value_keys(key_encryptor: Element, password: str) -> list[dict]:
    """Return the encrypted verifier, verifier hash and secret key, each with its password-derived decryption key."""
    spin_count = int(key_encryptor.get("spinCount"))
    salt = base64.b64decode(key_encryptor.get("saltValue"))
    if spin_count > _MAX_SPIN_COUNT:
        raise ValueError("the spin count exceeds what the format allows")
    hash_fn = _hash_function(key_encryptor)
    password_hash = hash_fn(salt + password.encode("utf-16-le")).digest()
    for iteration in range(spin_count):
        password_hash = hash_fn(
            iteration.to_bytes(4, "little") + password_hash
        ).digest()
    return [
        {
            "key": _pad_or_truncate(
                _digest(key_encryptor, password_hash + block_key),
                _key_size(key_encryptor),
            ),
            "data": _pad_or_truncate(salt, AES_BLOCK_SIZE)
            + _validate_block_alignment(
                base64.b64decode(key_encryptor.get(name)), at_least=AES_BLOCK_SIZE
            ),
        }
        for name, block_key in _BLOCK_KEYS.items()
    ]


def _hash_function(element: Element):
    algorithms = {
        "SHA1": hashlib.sha1,
        "SHA256": hashlib.sha256,
        "SHA384": hashlib.sha384,
        "SHA512": hashlib.sha512,
    }
    return algorithms[element.get("hashAlgorithm").replace("-", "")]


def _digest(element: Element, value: bytes) -> bytes:
    return _hash_function(element)(value).digest()


def _key_size(element: Element) -> int:
    return {"128": 16, "192": 24, "256": 32}[element.get("keyBits")]


def _pad_or_truncate(value: bytes, size: int) -> bytes:
    return value[:size].ljust(size, b"\x36")


def _validate_block_alignment(
    ciphertext: bytes | memoryview, at_least: int
) -> bytes | memoryview:
    if len(ciphertext) % AES_BLOCK_SIZE or len(ciphertext) < at_least:
        raise ValueError("the cipher text is cut off")
    return ciphertext


def _read_streams(
    content: bytes | memoryview, names: set[str]
) -> dict[str, memoryview]:
    """Read the named streams of a compound file as memoryviews, which allow zero-copy slicing."""
    sector_size = {9: 512, 12: 4096}[content[30]]
    (
        fat_sector_count,
        directory_start,
        _,
        mini_stream_cutoff,
        mini_fat_start,
        _,
        next_difat_sector,
        _,
    ) = struct.unpack_from("<8I", content, 44)
    sectors = memoryview(content)[sector_size:]
    difat = _unpack_uint32s(content[76:512])
    while len(difat) < min(fat_sector_count, len(content) // sector_size):
        *fat_sector_ids, next_difat_sector = _unpack_uint32s(
            _read_sector(sectors, next_difat_sector, sector_size)
        )
        difat += fat_sector_ids
    fat = _unpack_uint32s(
        b"".join(
            _read_sector(sectors, sector_id, sector_size)
            for sector_id in difat[:fat_sector_count]
        )
    )
    entries = list(
        struct.iter_unpack(
            "<64sH50xII4x",
            _read_sector_chain(sectors, fat, directory_start, sector_size),
        )
    )
    mini_sectors = _read_sector_chain(sectors, fat, entries[0][2], sector_size)
    mini_fat = _unpack_uint32s(
        _read_sector_chain(sectors, fat, mini_fat_start, sector_size)
    )
    streams = {}
    for raw_name, name_size, start_sector, length in entries[1:]:
        name = raw_name[: name_size - 2].decode("utf-16-le", "replace")
        if name in names:
            if length < mini_stream_cutoff:
                streams[name] = _read_sector_chain(
                    mini_sectors, mini_fat, start_sector, _MINI_SECTOR_SIZE
                )[:length]
            else:
                streams[name] = _read_sector_chain(
                    sectors, fat, start_sector, sector_size
                )[:length]
    return streams


def _unpack_uint32s(data: bytes | memoryview) -> list[int]:
    return list(struct.unpack(f"<{len(data) // 4}I", data))


def _read_sector(sectors: memoryview, sector_id: int, sector_size: int) -> memoryview:
    if (sector_id + 1) * sector_size > len(sectors):
        raise ValueError("the file is cut off")
    return sectors[sector_id * sector_size : (sector_id + 1) * sector_size]


def _read_sector_chain(
    sectors: memoryview, fat: list[int], sector_id: int, sector_size: int
) -> memoryview:
    buffer = bytearray()
    while sector_id <= _MAX_SECTOR_ID:
        if len(buffer) > len(sectors):
            raise ValueError("a sector chain runs in a circle")
        buffer += _read_sector(sectors, sector_id, sector_size)
        sector_id = fat[sector_id]
    return memoryview(buffer)
